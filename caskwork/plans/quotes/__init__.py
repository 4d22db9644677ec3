"""Stock quotes and their drawdowns."""
