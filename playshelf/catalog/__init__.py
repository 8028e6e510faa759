"""The app catalog: details, tags, the master table, and their history and reports."""
