"""The signal network and the image network, as computed on one batch inside a task."""
