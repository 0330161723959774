SELECT * EXCLUDE (volume_id) FROM named_municipal
