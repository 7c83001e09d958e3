"""Models trained on earlier matches to score later (holdout) matches, plus batting style analysis."""
