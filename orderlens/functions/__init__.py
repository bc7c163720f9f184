"""Column-level helpers shared by every operator: months, UTC dates, money and rates."""
