"""Load raw downloads into typed tables partitioned by year, and track data lost while loading."""
