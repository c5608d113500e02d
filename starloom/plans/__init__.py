"""Models and jobs: the music star, the lookup tables, the review star and whole loads."""
