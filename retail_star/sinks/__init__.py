"""Writers of the star: catalog publish, CSV export, SQL script, copies."""
