"""Town-level crime statistics from text files, worksheets and downloaded workbooks."""
