"""Graph analysis of the network, with elements as nodes and circuits as edges."""
