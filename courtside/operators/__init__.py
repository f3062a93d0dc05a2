"""DataFrame -> DataFrame building blocks: versions, columns, joins, checks, games, players."""
