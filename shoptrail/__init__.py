"""E-commerce clickstream analytics on Spark: a speed layer, a batch layer and reporting."""
