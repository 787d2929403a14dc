"""Models trained on invoice lines, and evaluation of their predictions."""
