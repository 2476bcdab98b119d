"""Models trained on adverts and stored as tables, so they do not have to fit on one machine."""
