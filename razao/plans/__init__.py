"""Jobs that load the stored tables of a folder and run one operation end to end."""
