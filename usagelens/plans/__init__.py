"""Jobs: operators composed over a folder of landed tables, ready to schedule."""
