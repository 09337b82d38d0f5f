"""Query operators over the shop tables, grouped by subject."""
