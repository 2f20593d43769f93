"""Jobs on multilingual `documents` and their `embeddings`."""
