"""DataFrame transformations for matches, teams and store updates."""
