"""Reading landed logs and writing records out."""
