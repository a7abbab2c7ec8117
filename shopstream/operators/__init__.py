"""DataFrame-to-DataFrame operators for logs, activity, alerts, changes, orders and sales."""
