"""Price-index analytics on Spark: landed statistical feeds to monthly rate reports."""
