"""DuckDB SQL stating what the sale export and search jobs return, with default parameters.

Tokens: each Han character is spaced apart first, then runs of letters and
digits are extracted from the lower-cased text (RE2 has no class subtraction).
"""

DAY = "2025-12-10"
KEYWORD = "red widget"


def tokens(expr: str) -> str:
    """SQL for the search tokens of a text expression."""
    return f"regexp_extract_all(regexp_replace(lower({expr}), '(\\p{{Han}})', ' \\1 ', 'g'), '[\\p{{L}}\\p{{N}}]+')"


PLAIN = "'[+-]?[0-9]+(\\.[0-9]+)?'"


def trimmed(c: str) -> str:
    return f"trim({c}, ' ' || chr(9) || chr(10) || chr(13))"


def truncated(c: str, typ: str) -> str:
    t = trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, {PLAIN}) THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS {typ}) END"


def plain_double(c: str) -> str:
    t = trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, {PLAIN}) THEN TRY_CAST({t} AS DOUBLE) END"


DAY_CTE = f"""
WITH d AS (SELECT DISTINCT * FROM sale_detail_daily WHERE dt = '{DAY}'),
tk AS (SELECT *, {tokens('sku_name')} AS toks FROM d),
kw AS (SELECT list_distinct({tokens(repr(KEYWORD))}) AS kws),
hits AS (SELECT tk.* FROM tk, kw WHERE len(list_intersect(tk.toks, kw.kws)) > 0)
"""

SALE_DETAIL_EXPORT_JOB_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sale_detail_daily WHERE dt = '{DAY}')
SELECT user_id, sku_id, user_gender, {truncated('user_age', 'INTEGER')} AS user_age, user_level,
       {plain_double('order_price')} AS order_price, sku_name, sku_tm_id, sku_category1_id, sku_category2_id,
       sku_category3_id, sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num,
       {truncated('order_count', 'BIGINT')} AS order_count, {plain_double('order_amount')} AS order_amount, dt
FROM d
"""

SKU_NAME_TOKENS_SQL = f"SELECT sku_id, {tokens('sku_name')} AS tokens FROM skus"

SALE_KEYWORD_MATCH_SQL = DAY_CTE + """
SELECT user_id, sku_id, sku_name, user_gender, CAST(len(list_intersect(list_distinct(toks), kws)) AS INTEGER) AS matched
FROM hits, kw
"""

SALE_HIT_COUNT_SQL = DAY_CTE + "SELECT count(*) AS total FROM hits"

SCORED_CTE = DAY_CTE + """
, st AS (SELECT count(*) AS n_docs, avg(coalesce(len(toks), 0)) AS avgdl FROM tk),
kt AS (SELECT unnest(kws) AS t FROM kw),
df AS (SELECT kt.t, count(tk.sku_id) AS n FROM kt LEFT JOIN tk ON list_contains(tk.toks, kt.t) GROUP BY kt.t),
terms AS (SELECT h.user_id, h.sku_id, df.t, df.n,
                 len(list_filter(h.toks, lambda x: x = df.t)) AS tf, coalesce(len(h.toks), 0) AS dl
          FROM hits h, df WHERE list_contains(h.toks, df.t)),
scored AS (SELECT user_id, sku_id,
                  round(sum(ln(1 + (st.n_docs - n + 0.5) / (n + 0.5)) * tf * 2.2
                            / (tf + 1.2 * (0.25 + 0.75 * dl / st.avgdl))), 6) AS score
           FROM terms, st GROUP BY user_id, sku_id),
ranked AS (SELECT h.*, s.score, row_number() OVER (ORDER BY s.score DESC, h.user_id, h.sku_id) AS rank
           FROM hits h JOIN scored s USING (user_id, sku_id) WHERE s.score > 0)
"""

SALE_RELEVANCE_RANK_SQL = SCORED_CTE + "SELECT user_id, sku_id, sku_name, score, rank FROM ranked"

SALE_PAGE_SQL = SCORED_CTE + f"""
SELECT rank, user_id, sku_id, sku_name, user_gender, {truncated('user_age', 'INTEGER')} AS user_age,
       {plain_double('order_price')} AS order_price, {plain_double('order_amount')} AS order_amount
FROM ranked WHERE rank BETWEEN 1 AND 5
"""

SALE_TERMS_FACET_SQL = DAY_CTE + """
, c AS (SELECT user_gender AS value, count(*) AS count FROM hits WHERE user_gender IS NOT NULL GROUP BY 1)
SELECT value, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, value) AS rank FROM c) WHERE rank <= 2
"""


def share_text(count: str, total: str) -> str:
    """Two-decimal text of count/total rounded half to even, no leading zero."""
    q = f"(({count}) * 100 // ({total}))"
    rest2 = f"(2 * (({count}) * 100 - {q} * ({total})))"
    r = f"(CASE WHEN {rest2} > ({total}) OR ({rest2} = ({total}) AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return (
        f"CASE WHEN ({total}) > 0 THEN (CASE WHEN {r} // 100 = 0 THEN '' ELSE CAST({r} // 100 AS VARCHAR) END)"
        f" || '.' || lpad(CAST({r} % 100 AS VARCHAR), 2, '0') END"
    )


SALE_GENDER_SHARE_SQL = DAY_CTE + f"""
, tot AS (SELECT count(*) AS total FROM hits),
g AS (SELECT * FROM (VALUES ('M', '男', 1), ('F', '女', 2)) v(gender, name, o)),
c AS (SELECT g.gender, g.name, (SELECT count(*) FROM hits WHERE user_gender = g.gender) AS count FROM g)
SELECT gender, name, count, CASE WHEN total > 0 THEN count / total END AS share,
       {share_text('count', 'total')} AS share_text
FROM c, tot
"""

SALE_AGE_SHARE_SQL = DAY_CTE + f"""
, tot AS (SELECT count(*) AS total FROM hits),
a AS (SELECT {truncated('user_age', 'INTEGER')} AS age FROM hits),
b AS (SELECT CASE WHEN age < 20 THEN '20以下' WHEN age <= 30 THEN '20到30' WHEN age > 30 THEN '30以上' END AS band,
             count(*) AS count FROM a GROUP BY 1)
SELECT band, count, count / total AS share, {share_text('count', 'total')} AS share_text
FROM b, tot WHERE band IS NOT NULL
"""
