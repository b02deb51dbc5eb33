"""Models fitted to detections and annotations."""
