SELECT * EXCLUDE (annotation_version) FROM complete_releases WHERE annotation_version = 'g62'
