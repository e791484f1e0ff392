"""Machine learning on the catalogue: rating and genre prediction, clustering and recommendations."""
