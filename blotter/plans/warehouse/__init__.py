"""Jobs that load the star schema: dimensions, dictionaries and facts."""
