"""Market basket mining: co-purchase patterns and product substitutes."""
