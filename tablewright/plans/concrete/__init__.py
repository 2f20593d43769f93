"""Jobs on `concrete_mixes`: ingredients, age and, where tested, strength."""
