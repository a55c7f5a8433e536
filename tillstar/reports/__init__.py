"""The eighteen standard reports, their six data marts, and detailed and comparison reports."""
