"""Jobs that incrementally update stored tables as new input arrives."""
