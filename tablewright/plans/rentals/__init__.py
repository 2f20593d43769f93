"""Jobs on `rental_listings`: short-term rentals whose numeric columns arrive as uncleaned strings."""
