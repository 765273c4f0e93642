"""DataFrame operators that transform raw GPS fixes into trajectories, features and sequences."""
