"""Data quality: profiles of the staged records and spot checks of the loaded warehouse."""
