"""Models trained on the message log and the votes.

Each job uses a holdout set, either the last seven days or a fifth of the groups, and returns the ground truth
alongside its predictions, so model quality can be evaluated on every run.
"""
