"""Full-history reports on customers, distributors, orders and load metrics."""
