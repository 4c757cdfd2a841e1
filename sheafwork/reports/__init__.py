"""Reports on centers, releases, storage, participants and submission history."""
