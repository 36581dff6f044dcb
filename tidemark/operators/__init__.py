"""DataFrame -> DataFrame operators. They work on batch and streaming input
alike wherever the underlying Spark operator allows it."""
