"""Named jobs: each reads the input tables under a root folder and returns a DataFrame."""
