"""Jobs on `job_postings`: job advertisements, a small fraction of which are fraudulent."""
