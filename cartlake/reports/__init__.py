"""Reports on sales, customers, deliveries, sellers, reviews and baskets."""
