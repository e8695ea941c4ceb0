"""Graph analyses of the credit network, in which people are linked by the movies they share."""
