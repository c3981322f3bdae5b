"""Models learned from the domain lists: host classifiers, naming schemes and extraction patterns."""
