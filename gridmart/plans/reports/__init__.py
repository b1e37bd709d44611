"""Standard reports on the retail fact table, and ad-hoc SQL over the whole warehouse."""
