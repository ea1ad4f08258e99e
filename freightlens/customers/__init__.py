"""Customer analytics: segmentation and satisfaction."""
