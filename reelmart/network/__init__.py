"""Graph analytics on the collaboration network of people and their shared titles."""
