"""Jobs on `recipe_lines`: the raw lines of a scraped JSON Lines file."""
