"""Sources: the topic, lookup tables, CSV drops and API fetches."""
