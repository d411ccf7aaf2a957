"""Column expressions used by the jobs: MIME views, text cleanup, tokens, hashes."""
