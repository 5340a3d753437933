"""The mall's metrics layer: a current-state star schema, its semantic models, and predefined metric queries."""
