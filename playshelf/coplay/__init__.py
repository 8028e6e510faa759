"""Co-play analysis: nearest neighbours, bundles and the graph of games played together."""
