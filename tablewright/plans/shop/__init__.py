"""Shop product statistics: the data behind the product dashboard's six charts."""
