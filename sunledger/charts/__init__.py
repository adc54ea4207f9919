"""SVG charts, rendered with column expressions for all sites in a single Spark plan."""
