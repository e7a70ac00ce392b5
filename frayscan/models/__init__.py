"""Clip classifiers, the frame encoder, and the weights table they are saved in."""
