"""Graph analyses of editors, pages and wikis."""
