"""Opening, conforming and writing the social tables."""
