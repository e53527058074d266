"""Jobs: each reads the order tables from a folder and runs one piece of the flow."""
