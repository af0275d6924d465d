"""Reports, file-to-file jobs and table-reading entry points."""
