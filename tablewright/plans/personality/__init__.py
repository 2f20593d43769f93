"""Jobs on `survey_responses`: answers on a 1-5 scale to a 50-item personality test."""
