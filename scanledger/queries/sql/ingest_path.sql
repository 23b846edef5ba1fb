-- uses: named_paths
SELECT path, dest, is_plain FROM named_paths WHERE layout = 'download'
