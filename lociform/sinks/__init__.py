"""Writers and readers of annotation databases and their manifests."""
