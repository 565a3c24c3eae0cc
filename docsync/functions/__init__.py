"""Column expressions: text analysis and relevance scoring."""
