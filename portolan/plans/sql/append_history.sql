SELECT * FROM repo_snapshots
