"""Models fitted to ratings, review texts and zip code profiles."""
