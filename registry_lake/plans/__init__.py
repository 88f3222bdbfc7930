"""Jobs: each reads the registry tables of a folder and produces one result table."""
