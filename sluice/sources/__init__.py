"""Sources: readers for change streams, landed files, REST endpoints and record sets."""
