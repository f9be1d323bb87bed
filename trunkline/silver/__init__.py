"""Silver layer: clean, join and classify the bronze data."""
