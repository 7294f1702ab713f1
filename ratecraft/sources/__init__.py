"""Reading tables and delivered CSV files, and publishing views."""
