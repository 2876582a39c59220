"""Example experiments that use only the public API and serve as templates for your own."""
